"""Table storage and parsers for raw JSON responses from weather providers."""
