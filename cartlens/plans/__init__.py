"""Query plans: each public function maps input DataFrames to one result
DataFrame and runs nothing until the result is read."""
