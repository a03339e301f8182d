"""Models trained on the extracts: trash prediction, upload volume, user segments and tag usage."""
