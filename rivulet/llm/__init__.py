"""Operators for preparing language-model training data, each a function of DataFrames."""

from rivulet.streaming.shipping import ship_package_code

# Their Python code travels with the tasks, so executors need not have the package.
ship_package_code()
