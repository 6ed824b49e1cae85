"""The data work of the library, as DataFrame -> DataFrame functions."""
