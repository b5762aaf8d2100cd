"""``DataFrame -> DataFrame`` jobs; they compose with ``df.transform``."""
