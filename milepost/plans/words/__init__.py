"""Word counts over documents, CSV files and text streams."""
