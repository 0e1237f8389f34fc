"""Operations of a training-data pipeline over documents and web pages.

Each module is one operation with its own general interface; ``queries`` applies
them to the tables of a folder with production parameters.
"""
