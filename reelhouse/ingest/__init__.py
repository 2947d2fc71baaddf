"""The distributed HTTP lookup, retry rounds and whole crawl runs."""
