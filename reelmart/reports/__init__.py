"""Business reports. Each takes a ``Warehouse`` and returns a DataFrame in presentation order."""
