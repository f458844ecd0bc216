"""DataFrame transformations for the data products and analyses. None of them takes a file path."""
