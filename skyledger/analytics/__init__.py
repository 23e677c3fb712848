"""Reports over the stored weather, station and sensor data."""
