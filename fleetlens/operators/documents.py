"""Encryption of document tables at rest with AES-GCM, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encrypt_column(text: Column, key: Column) -> Column:
    """AES-GCM ciphertext of the UTF-8 text; a random IV makes two encryptions differ."""
    return F.aes_encrypt(text, key, F.lit("GCM"))


def decrypt_column(cipher: Column, key: Column) -> Column:
    """Plain text back from the ciphertext; NULL with a wrong key (authentication fails)."""
    return F.try_aes_decrypt(cipher, key, F.lit("GCM")).cast("string")


def encrypt_documents(docs: DataFrame, key: bytes, col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Only the id and the encrypted column, ready to be stored."""
    return docs.select(id_col, encrypt_column(F.col(col), F.lit(key)).alias("cipher"))


def decrypt_documents(stored: DataFrame, key: bytes, id_col: str = "doc_id") -> DataFrame:
    return stored.select(id_col, decrypt_column(F.col("cipher"), F.lit(key)).alias("restored"))
