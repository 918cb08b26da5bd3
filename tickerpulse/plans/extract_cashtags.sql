SELECT partition, "offset", tickers FROM timed
