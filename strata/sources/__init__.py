"""Readers: table layout, document collections, file trees and topic streams."""
