"""Text corpus preprocessing for language-model training.

Documents are rows with an integer `doc_id` and a `text` column. Words are delimited by ASCII
whitespace, and null text is treated as empty. Each operator selects only the columns it needs,
so extra input columns cannot cause name collisions. Nothing else in the library imports this
package.
"""
