"""Operators that prepare text corpora for training language models."""

from hoopframe.shipping import ship_library

ship_library()
