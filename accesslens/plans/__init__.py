"""Named jobs: each reads the log tables of a warehouse folder, composes
sources and operators, and returns (or writes and reads back) a DataFrame."""
