"""Jobs that read the stored tables and return (and where asked, write) result tables."""
