"""Training-data operators: language-model scores, deduplication, licences, quality, token files, packing and more."""
