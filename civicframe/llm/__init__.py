"""Operators for preparing language-model training data.

Each module holds one operator as plain DataFrame-in, DataFrame-out functions;
``queries`` applies them to the tables of a folder. Nothing outside this
subpackage imports it.
"""
