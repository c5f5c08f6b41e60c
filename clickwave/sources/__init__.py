"""Readers and writers: project tables, behaviour CSV lines, text files, the
click feed and the labelled-line sink."""
