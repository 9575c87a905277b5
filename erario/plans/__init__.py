"""The bulletin's analyses, expressed as DataFrame plans."""
