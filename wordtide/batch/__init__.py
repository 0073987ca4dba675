"""Batch evaluation of a table of count requests using a fixed number of joins.

`wordtide.count` runs one Spark query per request, which does not scale to the millions of
requests in a server's logs. This package processes requests as DataFrame rows instead:

    flatten    validates each request and splits its series into search and comparison *sides*
    anchors    converts value lists and ranges into join keys
    scopes     finds the documents that match each distinct set of metadata filters
    postings   finds the occurrences of each distinct term, in one scan per count table
    sides      joins scopes and postings to compute base counts for each distinct side, using
               `combinations` for terms that must be evaluated together per document
    answers    joins each request's sides and computes its measures
    routing    runs this pipeline for each of several corpora

Work shared across requests, such as a popular term or a common denominator, is computed once.
"""
