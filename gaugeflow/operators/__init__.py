"""DataFrame -> DataFrame transformations, keyed by site, usable with ``df.transform``."""
