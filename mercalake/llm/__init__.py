"""Operators for preparing large text corpora as language-model training data.

Each module holds one operator with a general DataFrame interface and a job function of
``(spark, tables_dir)`` that applies it to a whole table of ``tables_dir``:

* ``line_quality``   - quality counts and removal of lines that many documents of a host share
* ``personal_data``  - e-mail addresses, cards, phones and other personal data, found and masked
* ``token_files``    - token ids in seekable zstandard files
* ``decontaminate``  - benchmark passages found through a positional inverted index
* ``simhash``        - near copies by SimHash fingerprints within a few bits
* ``warc``           - WARC archives with one zstandard frame per record
* ``repeated_text``  - byte-exact removal of long repeated strings
* ``licenses``       - licence texts found through their rare words
* ``packing``        - documents packed into training sequences
* ``token_counts``   - token counts by byte-pair merging
* ``collocations``   - phrases whose words belong together
* ``word_lattice``   - language-model scores over all splits of words into pieces
* ``hard_negatives`` - rows of another label that score nearly as high as a positive

``encoding``, ``rows``, ``word_ids``, ``files`` and ``components`` are shared helpers.
"""
