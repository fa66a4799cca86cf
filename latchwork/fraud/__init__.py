"""Failed-login burst detection, alert investigation and rule tuning."""
