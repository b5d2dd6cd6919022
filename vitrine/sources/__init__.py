"""Reading raw extracts, storing layered tables and CSV exchange."""
