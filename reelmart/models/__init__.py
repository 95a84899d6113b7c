"""Statistical and ML models: revenue drivers, missing-value imputation and licensing recommendations."""
