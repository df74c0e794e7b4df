"""Operators that turn a raw text corpus into training data for language models.

They take `documents`: any DataFrame with an integer `doc_id` and a string `text`. Unless an
operator documents otherwise:

- Null text is treated as an empty string, and empty input produces an empty result.
- Rows are never merged, even if `doc_id` is null or duplicated. Equal rows get equal results.
- Other columns pass through, but are overwritten by output columns with the same name.
- Text is never truncated; task memory is proportional to the size of a single text.
"""
