"""Text preprocessing for language model training. Nothing else in the library depends on this package.

``html_text``        main content extraction from web pages
``toxicity``         obfuscation-aware toxicity scoring with a weighted lexicon learned from labels
``line_dedup``       exact and fuzzy line deduplication
``minhash``          near-duplicate document detection
``embedding_dedup``  near-duplicate embedding detection
``fingerprints``     locality-sensitive hashes for estimating text similarity
``chat``             formatting of reply trees as conversations with loss masks
``bpe``              byte-pair encoding and decoding
``token_counts``     WordPiece token counts
``packing``          packing into fixed-length training sequences
``queries``          each operator exposed as a function of a SparkSession and an input folder
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
