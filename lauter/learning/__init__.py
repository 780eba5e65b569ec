"""Models trained on the directory. Rows are scored out of fold to prevent label leakage."""
