"""Police reports and yearly incident files."""
