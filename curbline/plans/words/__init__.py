"""Word frequency reports for books and documents."""
