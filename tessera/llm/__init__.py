"""Operators that prepare training text: filtering, de-duplication, decontamination, extraction and packing."""
