"""Sales reports over the bronze tables. Strings are matched exactly, and duplicate rows are summed."""
