"""Preparation of training text for language models, as Spark jobs over whole corpora.

* ``mixing``      interleave sources to target weights
* ``neardup``     near-duplicate documents
* ``packing``     pack tokenized documents into fixed-size sequences
* ``topk``        exact top-k inner-product search
* ``linededup``   near-duplicate lines
* ``ann``         approximate nearest neighbours on a pruned graph
* ``toxicity``    toxicity classifier
* ``language_model``  scoring of texts by a language model learnt from the corpus
* ``warc``        web archives and their capture index
* ``html_text``   visible text of web pages
* ``personal_data``  email and IP addresses, payment cards and phone numbers
* ``phrases``     collocations, per language
* ``merkle``      digest of a dataset, with a witness for each row
* ``jobs``        one job per operator over a folder of tables
"""
