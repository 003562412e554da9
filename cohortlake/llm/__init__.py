"""Text-corpus operators: deduplication, decontamination, classifiers, mixing, licences and web captures."""
