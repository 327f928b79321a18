"""Football statistics from the stored event documents and fixtures."""
