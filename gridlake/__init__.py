"""Bronze, silver and gold layers for motor-racing data, with downstream reports and models."""
