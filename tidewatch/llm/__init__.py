"""Operators for preparing text corpora: filtering, de-duplication, packing.

Each module holds one operator with a general interface, and the job that
applies it to a folder of tables.
"""
