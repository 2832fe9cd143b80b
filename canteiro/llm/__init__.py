"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Every operator takes a DataFrame of documents and handles edge cases the same way:

* Null text is treated as empty, and text of any length is processed in full.
* A null id is a valid id and sorts last.
* Empty input produces an empty result with the usual schema.
* Unused columns never affect an operator. If it passes them through, any column it adds replaces an existing column
  of the same name.

Nothing else in the library depends on this package.
"""
