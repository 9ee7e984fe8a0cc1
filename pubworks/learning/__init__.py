"""Models trained on the dataset itself to reduce calls to paid services."""
