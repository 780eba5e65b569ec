"""The batch jobs that build and maintain the bronze, silver and gold layers."""
