"""Clean, reconcile and load film data from scraped pages, a catalog and a ratings log."""

__version__ = "0.1.0"
