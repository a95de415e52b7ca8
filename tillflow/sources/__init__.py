"""Readers and writers: files, databases, message logs and keyed stores."""
