"""``DataFrame -> DataFrame`` transformations used by the jobs and reports. Chain them with ``DataFrame.transform``."""
