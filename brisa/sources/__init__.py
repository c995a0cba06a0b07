"""Reading and writing: declared table schemas, file readers, ordered sinks and write-once commit markers."""
