"""Jobs: operators composed over the lake's tables, one function per job."""
