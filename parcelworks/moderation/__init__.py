"""Rental portal moderation: review resolution, advert takedown and suspicious listing detection."""
