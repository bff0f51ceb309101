"""Operators that prepare text for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``clausewise.llm.queries`` applies them to a folder of tables.
"""
