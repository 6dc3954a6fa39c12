"""Operators that prepare text, chats and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
