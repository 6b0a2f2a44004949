"""PySpark analytics for a soil-sensor business: sales, web traffic, device telemetry and support tickets."""
