"""Text corpus operators: quality, near duplicates, decontamination, privacy, licences, tokens, packing and sharding."""
