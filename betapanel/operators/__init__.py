"""``DataFrame -> DataFrame`` building blocks; each works with ``df.transform``."""
