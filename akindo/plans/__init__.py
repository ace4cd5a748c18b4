"""The daily incremental load, replays over many days, the high-water mark, and jobs over a tables folder."""
