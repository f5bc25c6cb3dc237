"""Text corpus preprocessing for language model training.

Every operator follows the same conventions:

- It reads only the columns named in its arguments and ignores all others, regardless of name.
- It returns the passthrough columns in `keep`, followed by its result columns. A result column
  replaces a passthrough column of the same name.
- It produces one output row per input row, so duplicate rows and null ids are preserved, and empty
  input gives empty output. Null text is treated as an empty string.
"""
