"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies every operator to whole tables with production settings.
"""
