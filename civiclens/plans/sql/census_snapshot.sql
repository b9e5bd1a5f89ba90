SELECT * FROM community_census
