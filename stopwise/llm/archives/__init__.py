"""Web archives packaged as ZIP files (WACZ): WARC records and the CDXJ indexes that locate them."""
