"""Readers and writers for files, databases, stored models, published runs and temporary storage."""
