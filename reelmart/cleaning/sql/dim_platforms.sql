SELECT unnest([1, 2, 3, 4])::TINYINT AS platform_id,
    unnest(['Netflix', 'Hulu', 'Prime Video', 'Disney+']) AS platform_name
