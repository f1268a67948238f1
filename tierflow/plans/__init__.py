"""Jobs: everything that reads or writes tables lives here."""
