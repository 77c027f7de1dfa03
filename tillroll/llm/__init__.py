"""Preparation of text corpora for language-model training.

Each module holds one operator and a function of ``(spark, folder)`` that
applies it to the whole table it is meant for. Operators take DataFrames.
"""
