"""Operators that prepare a text corpus for training language models.

Each module here is one operator, DataFrame in and DataFrame out. ``kernels`` holds the array code that
their tasks run, ``support`` what several of them share, and ``queries`` applies them to a folder of tables.

These rules hold for all of them:

- A null text counts as an empty one, and an empty table gives an empty result.
- Ids are integers. They may repeat or be null. A null id comes after all others, and different texts
  under one id are ordered by their hash.
- A result column replaces an input column of the same name. All other columns pass through.
"""
