"""Jobs that build a named entity recognition (NER) dataset from crawled legal pages."""
