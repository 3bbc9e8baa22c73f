"""Byte-level BPE using a tokenization automaton (Berglund, Martens and van der Merwe, 2024).

The merges are compiled once into a deterministic automaton whose arcs are labelled with tokens, and
which accepts exactly the token sequences that BPE can produce. Each word matches exactly one path,
so encoding only looks up transitions and never applies merges or compares ranks. The tables depend
only on the vocabulary and are broadcast, so no text is shuffled.
"""
