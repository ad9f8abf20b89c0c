"""Landing-area readers and the table store."""
