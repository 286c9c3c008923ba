"""Census blocks: exploration, preprocessing and house value models."""
