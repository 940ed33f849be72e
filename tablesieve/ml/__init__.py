"""Feature encoding and binary classifier training, evaluation and explanation with MLlib."""
